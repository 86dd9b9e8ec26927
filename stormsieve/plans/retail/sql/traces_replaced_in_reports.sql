SELECT * REPLACE (
    if(trim(snowfall, ' ' || chr(9) || chr(10) || chr(13)) = 'T', '0.005', snowfall) AS snowfall,
    if(trim(preciptotal, ' ' || chr(9) || chr(10) || chr(13)) = 'T', '0.005', preciptotal)
        AS preciptotal)
FROM station_weather
