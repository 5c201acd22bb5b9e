SELECT opportunityid,
       CASE WHEN salesrep IS NULL OR upper(trim(salesrep, ' ')) IN ('', 'N/A', 'TBD') THEN NULL
            ELSE array_to_string(list_transform(string_split(lower(trim(salesrep, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS salesrep_label,
       CASE WHEN status_clean IS NULL THEN NULL
            ELSE array_to_string(list_transform(string_split(lower(trim(status_clean, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS stage_label
FROM silver_opportunities
