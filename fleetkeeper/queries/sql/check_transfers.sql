-- uses: judged_transfers
SELECT request_id, job_name, account_name, status FROM judged_transfers
