-- uses: checked_requests
SELECT request_id, verdict, ingredients FROM checked_requests
