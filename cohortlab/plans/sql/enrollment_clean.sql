-- uses: head_counts
SELECT * EXCLUDE (district) FROM head_counts WHERE district = 'Metro'
