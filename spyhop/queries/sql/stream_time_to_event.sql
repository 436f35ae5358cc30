-- uses: members
SELECT user_id, event_type, min(ts) AS first_ts,
       (epoch_us(min(ts)) - epoch_us(signup_ts)) // 1000000 AS seconds_to_event,
       min(received_ts) AS known_since
FROM app_events
JOIN members USING (user_id)
WHERE event_type IN ('tutorial_done', 'identity_verified', 'friend_invited')
  AND ts >= signup_ts AND ts < signup_ts + INTERVAL 21 DAY
GROUP BY user_id, event_type, signup_ts
