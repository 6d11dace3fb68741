SELECT * EXCLUDE (customer_count) FROM refreshed_sales
