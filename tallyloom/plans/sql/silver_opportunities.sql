SELECT * FROM silver_opportunities
