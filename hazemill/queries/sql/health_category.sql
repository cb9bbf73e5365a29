-- uses: scored_standard
SELECT * EXCLUDE (health_color) FROM scored_standard
