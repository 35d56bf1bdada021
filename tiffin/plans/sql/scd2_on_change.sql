SELECT * FROM name_history
