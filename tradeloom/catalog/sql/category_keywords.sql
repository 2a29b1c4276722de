SELECT *
FROM (
    VALUES
        (1, 'Skincare', 'skin|facial|beauty care'),
        (2, 'Makeup', 'makeup|cosmetic|lipstick|foundation|mascara'),
        (3, 'Hair Care', 'hair|shampoo|conditioner'),
        (4, 'Feminine Care', 'feminine|menstrual|sanitary|period care'),
        (5, 'Fashion Accessories', 'fashion|accessor|clothing|jewelry|jewellery|handbag'),
        (6, 'Wellness', 'wellness|health|supplement|vitamin|fitness')
) keywords (precedence, shop_category, pattern)
