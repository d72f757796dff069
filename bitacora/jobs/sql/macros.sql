-- How cells are read. RE2's \s lacks the vertical tab, the next-line character and the Unicode spaces.
CREATE MACRO cell(x) AS
CASE WHEN x NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
                    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN x END;

CREATE MACRO stripped(x) AS regexp_replace(x, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g');

CREATE MACRO upper_cased(x) AS upper(replace(x, 'ß', 'SS'));

CREATE MACRO normalized(x) AS upper_cased(stripped(x));

CREATE MACRO standardized(x) AS coalesce(replace(normalized(x), ' ', ''), '');

CREATE MACRO as_label(x) AS coalesce(normalized(x), '');

CREATE MACRO valid_nic(x) AS
x NOT IN ('0', ',', '', 'NAN', 'NONE') AND NOT regexp_matches(x, 'APA-|AP-|ASSET|COD');

CREATE MACRO digit_count(x) AS length(regexp_replace(x, '[^0-9]', '', 'g'));

CREATE MACRO word_set(x) AS
list_sort(list_distinct(regexp_extract_all(lower(strip_accents(coalesce(x, ''))), '[a-z]+')));

CREATE MACRO serial_tokens(x) AS
list_filter(
    list_transform(
        flatten(list_transform(
            string_split(normalized(cell(x)), ' '),
            lambda piece: string_split(
                piece, CASE WHEN contains(piece, ':') THEN ':' WHEN contains(piece, '//') THEN '//' ELSE '/' END))),
        lambda part: stripped(regexp_replace(stripped(part), '\.$', ''))),
    lambda token: token <> '');

CREATE MACRO event_id(moment, serial, document, kind) AS
strftime(moment, '%Y-%m-%d') || '_' || coalesce(serial, '') || '_' || as_label(document) || '_' || coalesce(kind, '');

-- One attempt at reading a date: the moment and the format's first field, or null.
CREATE MACRO read_as(x, shape, spelling) AS
CASE WHEN regexp_full_match(x, shape) AND year(try_strptime(x, spelling)) BETWEEN 1678 AND 2261
     THEN struct_pack(moment := try_strptime(x, spelling), first_field := left(spelling, 2)) END;

CREATE MACRO date_reading(x) AS
list_transform([stripped(regexp_replace(x, '[^0-9/:\s\v\x85\pZ-]', '', 'g'))], lambda timed: coalesce(
    read_as(timed, '\d{4}-\d\d?-\d\d? \d\d?:\d\d', '%Y-%m-%d %H:%M'),
    read_as(timed, '\d{4}-\d\d?-\d\d? \d\d?:\d\d:\d\d', '%Y-%m-%d %H:%M:%S'),
    read_as(timed, '\d\d?/\d\d?/\d{4} \d\d?:\d\d', '%d/%m/%Y %H:%M'),
    read_as(timed, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d', '%d/%m/%Y %H:%M:%S'),
    read_as(timed, '\d\d?-\d\d?-\d{4} \d\d?:\d\d', '%d-%m-%Y %H:%M'),
    read_as(timed, '\d\d?-\d\d?-\d{4} \d\d?:\d\d:\d\d', '%d-%m-%Y %H:%M:%S'),
    read_as(timed, '\d{4}/\d\d?/\d\d? \d\d?:\d\d', '%Y/%m/%d %H:%M'),
    read_as(timed, '\d{4}/\d\d?/\d\d? \d\d?:\d\d:\d\d', '%Y/%m/%d %H:%M:%S'),
    list_transform([stripped(replace(timed, ':', ''))], lambda plain: coalesce(
        read_as(plain, '\d{4}-\d\d?-\d\d?', '%Y-%m-%d'),
        read_as(plain, '\d\d?/\d\d?/\d{4}', '%d/%m/%Y'),
        read_as(plain, '\d\d?-\d\d?-\d{4}', '%d-%m-%Y'),
        read_as(plain, '\d{4}/\d\d?/\d\d?', '%Y/%m/%d'),
        read_as(plain, '\d\d?/\d\d?/\d{4}', '%m/%d/%Y'),
        read_as(plain, '\d\d?-\d\d?-\d{4}', '%m-%d-%Y'),
        read_as(plain, '\d{8}', '%Y%m%d'),
        read_as(plain, '\d{8}', '%d%m%Y'),
        read_as(plain, '\d\d?-\d\d?-\d\d', '%d-%m-%y'),
        read_as(plain, '\d\d?/\d\d?/\d\d', '%d/%m/%y'),
        read_as(plain, '\d\d?/\d\d?/\d\d', '%m/%d/%y'),
        read_as(plain, '\d\d?-\d\d?-\d\d', '%m-%d-%y'),
        read_as(plain, '\d{6}', '%d%m%y'),
        read_as(plain, '\d\d? \d\d? \d{4}', '%d %m %Y')))[1]))[1];

CREATE MACRO parsed_date(x) AS struct_extract(date_reading(x), 'moment');

-- The cell of a row that stands under the first header equal to x.
CREATE MACRO under(cells, header, x) AS cells[list_position(header, x)];

-- How many leading elements two different lists have in common.
CREATE MACRO common_start(x, y) AS
list_position(list_transform(list_zip(x, y), lambda pair: pair[1] IS DISTINCT FROM pair[2]), true) - 1;
