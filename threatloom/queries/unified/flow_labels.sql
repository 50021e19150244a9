SELECT *
FROM (
    VALUES
        ('BENIGN', 'net_normal', 1),
        ('DoS', 'dos_attack', 4),
        ('PortScan', 'recon', 3),
        ('BruteForce-SSH', 'brute_force', 4),
        ('Botnet', 'c2_beacon', 5),
        ('Infiltration', 'exfiltration', 5)
) AS known(label, category, level)
