-- uses: clean, complaint_monthly
SELECT * FROM complaint_monthly
