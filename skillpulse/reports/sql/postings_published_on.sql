SELECT * FROM job_postings WHERE pub_date = '03.04.2022'
