SELECT * FROM clean_bids
