"""Win, score, playing-style and next-match models, with their evaluation."""
