-- Riders' birthdays as dates: 'yyyy-MM-dd', 'dd/MM/yyyy' or 'd MMMM yyyy' (English months).
SELECT slug, birthday,
    CASE
        WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(trim(birthday), '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(trim(birthday), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(TRY_STRPTIME(trim(birthday), '%d/%m/%Y') AS DATE)
        WHEN regexp_full_match(trim(birthday), '[0-9]{1,2} +[A-Za-z]+ +[0-9]{4}') THEN TRY_CAST(TRY_STRPTIME(regexp_replace(lower(trim(birthday)), ' +', ' ', 'g'), '%d %B %Y') AS DATE)
    END AS birth_date
FROM riders
