-- Per member: friend pieces ('None' and '' count one, NULL counts -1), votes sent, compliments.
SELECT user_id, name, member_since,
       CAST(CASE WHEN friends IS NULL THEN -1 ELSE len(string_split(friends, ', ')) END AS INTEGER)
           AS friends_number,
       fans,
       CAST(useful AS BIGINT) + funny + cool AS total_rate_value_sent,
       CAST(compliment_hot AS BIGINT) + compliment_more + compliment_profile + compliment_cute
           + compliment_list + compliment_note + compliment_plain + compliment_cool
           + compliment_funny + compliment_writer + compliment_photos AS total_compliment_received
FROM reviewer
