SELECT * FROM bronze WHERE operation IN ('sale', 'purchase')
