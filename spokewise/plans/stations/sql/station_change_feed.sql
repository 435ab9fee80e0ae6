SELECT * FROM ${change_messages(false)}
