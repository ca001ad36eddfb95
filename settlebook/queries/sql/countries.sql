SELECT *
FROM (VALUES
    ('US', 'Market-US', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'),
    ('CA', 'Market-CA', '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
) AS known(country, home, date_shape)
