SELECT * FROM settlements
