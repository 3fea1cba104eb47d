-- The distance between the positions of the rows named point and target.
2 * 6378.1 * asin(sqrt(least(1, coalesce(
    pow(sin(radians(target.lat - point.lat) / 2), 2)
    + cos(radians(point.lat)) * cos(radians(target.lat))
    * pow(sin(radians(target.lng - point.lng) / 2), 2),
    1
))))
