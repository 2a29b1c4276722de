-- Each landed file with its text: UTF-8 without a byte-order mark, or else Windows-1252.
SELECT
    *,
    coalesce(
        ltrim(try(decode(content)), chr(65279)),
        array_to_string(
            list_transform(
                list_transform(regexp_extract_all(hex(content), '..'), lambda pair: CAST('0x' || pair AS INTEGER)),
                lambda code: CASE
                    WHEN code BETWEEN 128 AND 159 AND code NOT IN (129, 141, 143, 144, 157)
                        THEN substr('€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ', code - 127, 1)
                    ELSE chr(code)
                END
            ),
            ''
        )
    ) AS text
FROM landing_files
