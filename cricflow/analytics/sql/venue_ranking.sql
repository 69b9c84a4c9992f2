-- uses: dim_venues
SELECT row_number() OVER (ORDER BY matches_played DESC, venue_name, city) AS position, *
FROM dim_venues
