-- needs: silver_rows
SELECT DISTINCT session_uid FROM silver_rows
