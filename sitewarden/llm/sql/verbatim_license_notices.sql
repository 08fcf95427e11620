-- The licences of each document that has some common notices as lines of their own.
WITH notices (license_id, notice) AS (
    VALUES ('Apache-2.0', 'Licensed under the Apache License, Version 2.0.'),
           ('CC-BY-NC-4.0', 'Licensed under CC BY-NC 4.0.'),
           ('GPL-3.0', 'This work is licensed under the GNU General Public License, version 3.'),
           ('LicenseRef-All-Rights-Reserved', 'All rights reserved.'),
           ('MIT', 'Released under the MIT License.')
), lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS notice FROM documents
)
SELECT doc_id, list_sort(list_distinct(list(license_id))) AS licenses
FROM lines LEFT JOIN notices USING (notice)
GROUP BY doc_id
