SELECT partition_no, msg_offset, age, try_cast(2025 - age::BIGINT AS INTEGER) AS birth_year FROM ${parsed_persons}
