SELECT * FROM dim_sales_rep
