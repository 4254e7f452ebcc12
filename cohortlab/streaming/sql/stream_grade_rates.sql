-- uses: grade_rate_report
SELECT * FROM grade_rate_report
