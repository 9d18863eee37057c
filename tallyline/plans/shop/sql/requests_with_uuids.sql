-- The requests, with their user and target in lower case where these are UUIDs.
SELECT *,
       if(regexp_full_match(user_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'), lower(user_id), NULL)
           AS user_uuid,
       if(regexp_full_match(target_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'), lower(target_id), NULL)
           AS target_uuid
FROM api_requests
