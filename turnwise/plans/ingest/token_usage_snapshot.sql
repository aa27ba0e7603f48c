-- An unchanged copy.
SELECT * FROM genai_requests_usage
