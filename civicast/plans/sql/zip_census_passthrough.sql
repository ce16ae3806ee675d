SELECT * FROM zip_census
