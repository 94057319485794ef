-- Elite years split on ',' after repairing a standalone '20,20' to '2020'.
SELECT user_id,
       string_split(regexp_replace(elite, '(^|[^0-9])20,20([^0-9]|$)', '\12020\2', 'g'), ',')
           AS elite_years
FROM reviewer
