-- masked_preview: first five rows of the masked table by month code, then advisor code.
-- Uses the view masked_advisor_table.
SELECT * FROM masked_advisor_table ORDER BY data_referencia, codigo_assessor LIMIT 5
