SELECT * FROM $top_technologies
