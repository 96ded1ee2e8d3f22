from marketstar.cli import main

main()
