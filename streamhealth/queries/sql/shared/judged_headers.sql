-- Whether each waiting export can be loaded.
SELECT *,
       CASE WHEN NOT regexp_full_match(component, '[a-z0-9_]+') THEN 'bad_component'
            WHEN len(list_distinct(lower_names)) = len(lower_names) AND CASE feed
                WHEN 'availability' THEN
                    list_has_all(lower_names,
                                 ['_time', 'title', 'cfacility', 'cregion', 'host', 'total'])
                    AND len(list_intersect(lower_names, ['errorcount', 'successcount'])) = 1
                WHEN 'success' THEN
                    list_has_all(lower_names,
                                 ['_time', 'cregion', 'host', 'streamid', 'failures', 'successes'])
                END THEN 'loaded'
            ELSE 'bad_header'
       END AS status
FROM split_headers
