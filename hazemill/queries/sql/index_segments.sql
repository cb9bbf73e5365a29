-- The straight pieces of the index, each for PM2.5 over `above` and up to `up_to`.
SELECT above::DOUBLE AS above, up_to::DOUBLE AS up_to, origin::DOUBLE AS origin,
       base::DOUBLE AS base, slope::DOUBLE AS slope, label, color
FROM (VALUES
    ('-inf',  '12',    0,     0,   50 / 12,   'Good',                           '#00E400'),
    ('12',    '35.4',  12,    50,  50 / 23.4, 'Moderate',                       '#FFFF00'),
    ('35.4',  '55.4',  35.4,  100, 50 / 20,   'Unhealthy for Sensitive Groups', '#FF7E00'),
    ('55.4',  '150.4', 55.4,  150, 50 / 95,   'Unhealthy',                      '#FF0000'),
    ('150.4', '250.4', 150.4, 200, 100 / 100, 'Very Unhealthy',                 '#8F3F97'),
    ('250.4', 'inf',   250.4, 300, 100 / 150, 'Hazardous',                      '#7E0023')
) AS segments(above, up_to, origin, base, slope, label, color)
