-- uses: messages
SELECT * EXCLUDE (payload) FROM messages
