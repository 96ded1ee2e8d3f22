-- uses: lines
SELECT line_id, topic, if(reason IN ('malformed', 'bad_type'), 'unreadable', 'sent') AS outcome,
       if(outcome = 'sent', record_id, NULL) AS record_id,
       if(outcome = 'sent', label, NULL) AS label, if(outcome = 'sent', amount, NULL) AS amount
FROM lines
