SELECT ticker, price_date, if(is_carried_forward, NULL, f.close_price) AS close_price, is_carried_forward AS is_gap,
    f.close_price AS last_close
FROM price_forward_fill f
