SELECT * FROM described_products
