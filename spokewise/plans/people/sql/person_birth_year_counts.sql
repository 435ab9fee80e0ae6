SELECT birth_year, count(*) AS count FROM ${person_birth_years} GROUP BY birth_year
