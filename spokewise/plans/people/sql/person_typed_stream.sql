SELECT name, country, city, CASE WHEN age_type <> 'VARCHAR' THEN age END AS age FROM ${parsed_persons}
