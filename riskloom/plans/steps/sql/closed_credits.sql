SELECT * FROM credits WHERE credit_active = 'Closed'
