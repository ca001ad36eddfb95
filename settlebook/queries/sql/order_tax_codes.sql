-- uses: tax_report_state_rows, white_space
SELECT
    order_id,
    tax_location,
    CASE
        WHEN upper(tax_location) IN ('ALBERTA', 'BRITISH COLUMBIA', 'MANITOBA', 'NORTHWEST TERRITORIES', 'NUNAVUT',
                                     'QUEBEC', 'SASKATCHEWAN', 'YUKON TERRITORY') THEN 'GST'
        WHEN upper(tax_location) = 'NEW BRUNSWICK' THEN 'HST NB 2016'
        WHEN upper(tax_location) = 'NEWFOUNDLAND AND LABRADOR' THEN 'HST NL 2016'
        WHEN upper(tax_location) = 'NOVA SCOTIA' THEN 'HST NS 2025'
        WHEN upper(tax_location) = 'ONTARIO' THEN 'HST ON'
        WHEN upper(tax_location) = 'PRINCE EDWARD ISLAND' THEN 'HST PEI'
        ELSE ''
    END AS tax_code
FROM (
    SELECT
        row_seq,
        trim(order_id, (SELECT chars FROM white_space)) AS order_id,
        trim(jurisdiction_name, (SELECT chars FROM white_space)) AS tax_location
    FROM tax_report_state_rows
)
WHERE order_id <> '' AND tax_location <> ''
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_seq DESC) = 1
