SELECT DISTINCT event_id,
       CASE WHEN trim(split_part(coalesce(forwarded_for, ''), ',', 1), ' ' || chr(9) || chr(10) || chr(13)) <> ''
                THEN trim(split_part(coalesce(forwarded_for, ''), ',', 1), ' ' || chr(9) || chr(10) || chr(13))
            WHEN trim(coalesce(real_ip, ''), ' ' || chr(9) || chr(10) || chr(13)) <> ''
                THEN trim(coalesce(real_ip, ''), ' ' || chr(9) || chr(10) || chr(13))
            ELSE 'unknown' END AS client_key
FROM request_log
