-- uses: members, stream_time_to_event
SELECT user_id, event_type, first_ts, seconds_to_event, first_ts IS NOT NULL AS reached
FROM (
    SELECT user_id, unnest(['tutorial_done', 'identity_verified', 'friend_invited']) AS event_type
    FROM members
)
LEFT JOIN stream_time_to_event USING (user_id, event_type)
