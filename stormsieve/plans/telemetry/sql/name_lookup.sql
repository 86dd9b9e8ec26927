SELECT feature_number, arg_max(feature_name, entry_no) AS feature_name, count(*) AS n_entries
FROM (SELECT entry_no,
             trim(feature_number, ' ' || chr(9) || chr(10) || chr(13)) AS feature_number,
             trim(feature_name, ' ' || chr(9) || chr(10) || chr(13)) AS feature_name
      FROM feature_dictionary)
WHERE feature_number <> '' AND feature_name <> ''
GROUP BY feature_number
