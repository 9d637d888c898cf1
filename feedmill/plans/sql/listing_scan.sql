SELECT * FROM submissions
