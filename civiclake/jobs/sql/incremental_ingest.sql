SELECT year(created_date)::INTEGER AS created_year, month(created_date)::INTEGER AS created_month,
       * EXCLUDE (arrival_id)
FROM refreshed_lake
