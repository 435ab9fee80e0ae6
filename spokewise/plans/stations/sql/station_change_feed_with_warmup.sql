SELECT * FROM ${change_messages(true)}
