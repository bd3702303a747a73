SELECT * FROM wind_share
