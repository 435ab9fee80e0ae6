SELECT name, country, city, age FROM ${parsed_persons}
