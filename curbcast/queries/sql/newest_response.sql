-- uses: forecast_payload_validation
SELECT payload_id, landed_at, body
FROM forecast_payloads JOIN forecast_payload_validation USING (payload_id)
WHERE status = 'ok'
ORDER BY issued_at DESC, payload_id DESC
LIMIT 1
