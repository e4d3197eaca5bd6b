-- With unchanged sources, the lasting table holds the conformed sales of all days its runs cover.
SELECT * FROM fuel_sales
