SELECT value, name, country, city, age FROM ${parsed_persons}
