-- The requests with A to Z of their terms in lower case.
SELECT lookup_id, kind,
       translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
       translate(other_term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS other_term
FROM stat_lookups
