SELECT patient_id, gender, birth_date, is_deceased, if(is_deceased, 'Deceased', 'Alive') AS vital_status,
       year(deceased_at)::INTEGER AS death_year,
       years - (birth_date + to_years(years::INTEGER) > last_day)::INTEGER AS age_years,
       CASE WHEN age_years <= 17 THEN '0-17' WHEN age_years <= 34 THEN '18-34' WHEN age_years <= 49 THEN '35-49'
            WHEN age_years <= 64 THEN '50-64' WHEN age_years <= 79 THEN '65-79' ELSE '80+' END AS age_band,
       marital_status, city, file_name, entry_index
FROM (
    SELECT *, coalesce(deceased_at::DATE, DATE '2022-04-12') AS last_day, year(last_day) - year(birth_date) AS years
    FROM patient_versions
)
