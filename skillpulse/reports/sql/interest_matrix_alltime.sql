SELECT * EXCLUDE (feed) FROM $chart_matrices WHERE feed = 'alltime'
