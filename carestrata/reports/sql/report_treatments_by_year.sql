SELECT year, count(*) FILTER (kind = 'medicine') AS prescriptions,
       count(DISTINCT patient_id) FILTER (kind = 'medicine') AS patients_prescribed,
       count(*) FILTER (kind = 'procedure') AS procedures_done, count(*) FILTER (kind = 'vaccine') AS vaccines_given
FROM (SELECT unnest(range(2000, 2023))::INTEGER AS year) LEFT JOIN treatment USING (year)
GROUP BY ALL
