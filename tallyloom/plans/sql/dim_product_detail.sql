SELECT * FROM dim_product_detail
