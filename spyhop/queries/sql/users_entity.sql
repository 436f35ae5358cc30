-- uses: members, initial_deposit, time_to_event
SELECT user_id, cohort_start, signup_ts, country, platform, channel, age, referred,
       d.initial_deposit::DOUBLE AS initial_deposit,
       t.seconds_to_event AS seconds_to_tutorial_done,
       i.seconds_to_event AS seconds_to_identity_verified,
       f.seconds_to_event AS seconds_to_friend_invited,
       t.reached AS reached_tutorial_done,
       i.reached AS reached_identity_verified,
       f.reached AS reached_friend_invited
FROM members
JOIN initial_deposit d USING (user_id)
JOIN (SELECT * FROM time_to_event WHERE event_type = 'tutorial_done') t USING (user_id)
JOIN (SELECT * FROM time_to_event WHERE event_type = 'identity_verified') i USING (user_id)
JOIN (SELECT * FROM time_to_event WHERE event_type = 'friend_invited') f USING (user_id)
