SELECT * FROM job_postings WHERE technology = ''
