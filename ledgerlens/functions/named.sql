CREATE OR REPLACE TEMPORARY FUNCTION two_decimals(amount DECIMAL(30, 0), unit BIGINT) RETURNS STRING
COMMENT 'An integer in the given unit, to 2 decimals. Rounding is exact, with halves away from zero.'
RETURN string(round(CAST(amount * 1000 DIV nullif(unit, 0) AS DECIMAL(19, 0)) / 1000, 2));

CREATE OR REPLACE TEMPORARY FUNCTION readable_size(bytes DECIMAL(30, 0)) RETURNS STRING
COMMENT 'A size in the largest binary unit that is not above it: 0.00 B, 350.00 KiB.'
RETURN CASE
    WHEN abs(bytes) >= 1L << 40 THEN two_decimals(bytes, 1L << 40) || ' TiB'
    WHEN abs(bytes) >= 1L << 30 THEN two_decimals(bytes, 1L << 30) || ' GiB'
    WHEN abs(bytes) >= 1L << 20 THEN two_decimals(bytes, 1L << 20) || ' MiB'
    WHEN abs(bytes) >= 1L << 10 THEN two_decimals(bytes, 1L << 10) || ' KiB'
    ELSE bytes || '.00 B'
END;

CREATE OR REPLACE TEMPORARY FUNCTION readable_count(number DECIMAL(30, 0)) RETURNS STRING
COMMENT 'A count as 999, 15.43K, 1.50M or 2.00B. Null reads as 0.'
RETURN CASE
    WHEN number >= 1000000000 THEN two_decimals(number, 1000000000) || 'B'
    WHEN number >= 1000000 THEN two_decimals(number, 1000000) || 'M'
    WHEN number >= 1000 THEN two_decimals(number, 1000) || 'K'
    ELSE string(nvl(number, 0))
END;

CREATE OR REPLACE TEMPORARY FUNCTION short_id(id STRING) RETURNS STRING
COMMENT 'An identifier of over 20 characters as its first 12, three dots and its last 8. Null reads as empty.'
RETURN if(length(id) > 20, left(id, 12) || '...' || right(id, 8), nvl(id, ''));

CREATE OR REPLACE TEMPORARY FUNCTION hex_digits(text STRING) RETURNS STRING
COMMENT 'The digits of a hex number, with or without 0x before them. Any other text gives null.'
RETURN nullif(regexp_extract(text, r'\A(?:0x)?([0-9a-fA-F]++)\z', 1), '');

CREATE OR REPLACE TEMPORARY FUNCTION hex_to_decimal(text STRING) RETURNS STRING
COMMENT 'The exact decimal digits of a hex number of any width. Any other text gives null.'
RETURN CASE WHEN hex_digits(text) IS NOT NULL
    THEN reflect('org.apache.commons.lang3.math.NumberUtils', 'createBigInteger', '0x' || hex_digits(text))
END;

CREATE OR REPLACE TEMPORARY FUNCTION hex_to_bigint(text STRING) RETURNS BIGINT
COMMENT 'The value of a hex number below 2^63. Any other text gives null.'
RETURN try_cast(conv(regexp_extract(text, r'\A(?:0x)?0*([0-9a-fA-F]{1,16})\z', 1), 16, 10) AS BIGINT);

CREATE OR REPLACE TEMPORARY FUNCTION period_seconds(unit STRING) RETURNS INT
COMMENT 'The length of a second, minute, hour, day or week. Any other unit is an error.'
RETURN CASE lower(unit)
    WHEN 'second' THEN 1 WHEN 'minute' THEN 60 WHEN 'hour' THEN 3600 WHEN 'day' THEN 86400 WHEN 'week' THEN 604800
    ELSE raise_error(concat_ws(' ', 'the unit must be second, minute, hour, day or week, not', unit))
END;

CREATE OR REPLACE TEMPORARY FUNCTION start_of(unit STRING, moment TIMESTAMP) RETURNS TIMESTAMP
COMMENT 'The start of the UTC second, minute, hour, day or week that holds the moment. Weeks begin on Monday.'
RETURN timestamp_seconds(unix_seconds(moment) - pmod(unix_seconds(moment) - 4 * 86400, period_seconds(unit)));

CREATE OR REPLACE TEMPORARY FUNCTION boundaries_between(unit STRING, earlier TIMESTAMP, later TIMESTAMP) RETURNS BIGINT
COMMENT 'How many UTC boundaries of the unit lie between two moments: from 00:00:59 to 00:01:00 is 1 minute.'
RETURN (unix_seconds(start_of(unit, later)) - unix_seconds(start_of(unit, earlier))) DIV period_seconds(unit);

CREATE OR REPLACE TEMPORARY FUNCTION utc_date(moment TIMESTAMP) RETURNS DATE
COMMENT 'The UTC date of a moment, whatever the time zone of the session.'
RETURN date_from_unix_date(int(floor(unix_seconds(moment) / 86400)));

CREATE OR REPLACE TEMPORARY FUNCTION utc_month(moment TIMESTAMP) RETURNS INT
COMMENT 'The UTC month of a moment as in 202401, which is how month folders are named.'
RETURN year(utc_date(moment)) * 100 + month(utc_date(moment));
