SELECT * FROM refreshed_sales
