-- When the card feed is consumed, the report equals the batch card sales report.
SELECT * FROM card_sales
