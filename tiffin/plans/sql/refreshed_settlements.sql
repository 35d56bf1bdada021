SELECT * EXCLUDE (published) FROM settlements WHERE published
