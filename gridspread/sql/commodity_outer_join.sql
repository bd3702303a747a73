SELECT * FROM quotes_joined
